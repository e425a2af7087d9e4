"""Multiclass gradient-boosted trees. Spark ML's implementation supports only two classes.

The trees follow Chen and Guestrin (2016): regularised second-order gains and leaf values, computed
from histograms of binned numeric features. Categorical features use one-vs-rest splits, equivalent
to splitting on their one-hot columns. Rows stay partitioned on the executors and Spark aggregates
the per-partition sums, so every split and leaf is computed from all rows.

Boosting rounds run sequentially. A round's trees, one per class, grow together by one level per
pass. A dataset small enough for one task is trained entirely inside that task, because a pass over
it takes far less time than launching a Spark job. The algorithm and resulting trees are the same.

``trees`` defines the model, ``passes`` runs ``histograms`` in the tasks, ``growth`` derives splits
and leaves from the aggregated sums, and ``classifier`` orchestrates them.
"""
