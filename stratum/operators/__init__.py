"""DataFrame -> DataFrame building blocks. Operators take column names and stay lazy,
except where a fit or a small statistic (a quantile, a class count) must be known to build
the plan; those run one aggregate and say so."""
