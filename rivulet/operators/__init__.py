"""DataFrame operators used by the jobs."""

from rivulet.operators.graph import bipartite_components, pagerank
from rivulet.operators.latest import latest_by_key, merge_latest
from rivulet.operators.ranking import top_k_with_ties
from rivulet.operators.scan import number_rows, running_aggregate
from rivulet.operators.sketches import frequent_items

__all__ = ["bipartite_components", "pagerank", "latest_by_key", "merge_latest",
           "top_k_with_ties", "number_rows", "running_aggregate", "frequent_items"]
