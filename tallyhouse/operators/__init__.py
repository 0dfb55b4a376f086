"""Domain-independent DataFrame operators. All stay parallel when keys are heavily skewed."""
