"""Column expressions and statistics shared by every operator: missing-value
rules, text parsing rules, column roles and scalable exact statistics."""
