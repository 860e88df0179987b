"""Model explainability. Explanations describe model behavior and do not imply causation."""
