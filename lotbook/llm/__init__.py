"""Text preprocessing for language model training. Nothing else in lotbook depends on this."""
