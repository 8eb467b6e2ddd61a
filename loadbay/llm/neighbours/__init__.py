"""Approximate nearest neighbour search by cosine similarity, using LSH forests."""
