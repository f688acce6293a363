"""Text preprocessing for language-model training, from web pages to packed sequences of token ids."""
