"""DataFrame operators, grouped by the layer of the model they build."""
