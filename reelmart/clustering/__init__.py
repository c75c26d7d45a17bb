"""K-means as DataFrame aggregations, with labels that do not depend on how the data is laid out.

MLlib's k-means samples its start partition by partition, so the same data gets other labels on another
cluster, and it cannot be given a start. Tiers that are compared from day to day need both.
"""
