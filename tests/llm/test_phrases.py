"""Boilerplate phrases in long and short lines. All texts are made up for the test."""

from tableprep.llm import line_cleaning


def test_an_article_may_mention_cookies(spark):
    article = " ".join(f"word{i}" for i in range(60)) + " and the cookies were eaten."
    rows = [(0, article), (1, f"{article}\nThis site uses cookies.\nRead our privacy policy and terms of use.")]
    kept = line_cleaning.clean_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: r.text for r in kept} == {0: article, 1: article}
