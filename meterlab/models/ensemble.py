"""Library-independent representation and scoring of tree ensembles as Arrow node tables.

Trees are traversed with NumPy over Arrow batches. As nested CASE expressions, even a few dozen
trees would exceed the JVM method size limit, and the query plan would grow with the model.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A node is either a leaf with a value or a split that routes values <= ``threshold`` to ``le_node``. Roots are node 0.
NODE_SCHEMA = "tree int, node int, feature string, threshold double, le_node int, gt_node int, leaf_value double"

# The ensembles used for scoring are sent to every executor, at 28 bytes per node.
MAX_NODES = 30_000_000


def sort_nodes(nodes: pa.Table) -> pa.Table:
    return nodes.sort_by([("tree", "ascending"), ("node", "ascending")])


def predict_ensemble(
    ensembles: Mapping[int, pa.Table], meter: Column, features: Sequence[str]
) -> Column:
    """Sum each row's leaf values over its meter's trees. Return null if there is no ensemble or a feature is null."""
    if sum(map(len, ensembles.values())) > MAX_NODES:
        raise ValueError(
            f"ensembles of over {MAX_NODES:,} nodes are too large to send to every executor"
        )
    forests = {
        meter_code: _Forest(nodes, features) for meter_code, nodes in ensembles.items()
    }

    @F.arrow_udf("double")
    def sum_of_leaves(meters: pa.Array, *columns: pa.Array) -> pa.Array:
        meter_codes = meters.to_numpy(zero_copy_only=False)
        matrix = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
        is_complete = ~np.isnan(matrix).any(axis=0)
        predictions = np.full(len(meter_codes), np.nan)
        for meter_code, forest in forests.items():
            if (mask := is_complete & (meter_codes == meter_code)).any():
                predictions[mask] = forest.predict(matrix.compress(mask, axis=1))
        return pa.array(predictions, from_pandas=True)

    return sum_of_leaves(meter, *features)


class _Forest:
    """Trees stored as flat arrays with one entry per node. Both child pointers of a leaf refer to the leaf itself."""

    def __init__(self, nodes: pa.Table, features: Sequence[str]):
        nodes = sort_nodes(nodes)

        def build_node_keys(column: str) -> np.ndarray:
            return nodes["tree"].to_numpy().astype(np.int64) * 2**32 + pc.coalesce(
                nodes[column], nodes["node"]
            )

        self.roots = np.flatnonzero(nodes["node"].to_numpy() == 0)
        self.is_leaf = nodes["leaf_value"].is_valid().to_numpy()
        self.leaf_values = nodes["leaf_value"].to_numpy()
        self.thresholds = nodes["threshold"].to_numpy()
        self.columns = pc.index_in(
            nodes["feature"].fill_null(features[0]), pa.array(features)
        ).to_numpy()
        child_keys = np.column_stack(
            [build_node_keys("le_node"), build_node_keys("gt_node")]
        ).ravel()
        self.children = np.searchsorted(build_node_keys("node"), child_keys).astype(
            np.int32
        )

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Score a ``matrix`` of shape (features, rows), traversing each tree level by level for all rows at once."""
        values = matrix.ravel()
        row_count = np.intp(matrix.shape[1])
        row_indices = np.arange(row_count)
        predictions = np.zeros(row_count)
        for root in self.roots:
            nodes = (
                self.children[2 * root :]
                .take(matrix[self.columns[root]] > self.thresholds[root])
                .astype(np.intp)
            )
            # The first row is usually not at a leaf yet, so checking it first short-circuits the full check.
            while not (
                self.is_leaf[nodes[:1]].all() and self.is_leaf.take(nodes).all()
            ):
                is_greater = values.take(
                    self.columns.take(nodes) * row_count + row_indices
                ) > self.thresholds.take(nodes)
                # Cast to intp once; otherwise NumPy would upcast the indices on every lookup.
                nodes = self.children.take(2 * nodes + is_greater).astype(np.intp)
            predictions += self.leaf_values.take(nodes)
        return predictions
