"""DataFrame transformations. The row-wise ones work in both batch and streaming queries."""
