"""Training-data operators over text, pages and embeddings; nothing else in the library imports them."""
