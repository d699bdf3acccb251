"""Streaming byte-pair encoding (BPE) and decoding with a pretrained vocabulary."""
