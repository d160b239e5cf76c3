"""Encode texts as sampled SentencePiece segmentations and decode them back to text."""
