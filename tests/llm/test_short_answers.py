"""Benchmark items with changed or short answers. All texts are made up for the test."""

from tableprep.llm import decontamination


def test_one_changed_word_does_not_hide_an_item(spark):
    question = " ".join(f"word{i}" for i in range(40)) + "\n"
    docs = spark.createDataFrame([(1, question + "look for.&&&"), (2, question + "look elsewhere"), (3, question[:150])], "doc_id int, text string")
    items = spark.createDataFrame([(7, question + "look for."), (8, question + "a long answer of many other words")], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(1, 7), (2, 7)}
