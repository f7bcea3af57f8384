"""Named queries over a data folder and the batch jobs built from them."""
