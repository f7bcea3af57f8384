"""DataFrame-in, DataFrame-out operators over the shop datasets."""
