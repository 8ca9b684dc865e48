"""Token encoding, decoding and counting with a pretrained tokenizer's vocabulary."""
