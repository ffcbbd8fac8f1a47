"""Value rules, lossless JSON, field edits and the Arrow document kernels."""
