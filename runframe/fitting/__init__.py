"""Batched least-squares fitting of many small problems.

Spark aggregates the measurements into a few sums per problem. The rod fits then take one *profile*
per row: each sensor's mean `<sensor>`, value count `n_<sensor>` and position `x_<sensor>`, plus the
conductivity `k_mean`. Weighting each mean by its count gives the same fit as using the individual
values.
"""
