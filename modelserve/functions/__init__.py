"""Column expressions: version and id parsing, record rendering, kernels."""
