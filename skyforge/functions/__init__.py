"""Column expressions and small per-row helpers: labels, hash buckets, text clean-up, PNG codec, face detector."""
