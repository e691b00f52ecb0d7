"""DataFrame-to-DataFrame operators: alignment, features, labels, ridge fitting,
message pairing and encodings."""
