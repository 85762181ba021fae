"""Merge each micro-batch into stored counts exactly once, and publish the derived views."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from carelake.operators.joins import keep_matching
from carelake.operators.literals import empty_df
from carelake.session import scratch_table
from carelake.sources.files import AtomicFileStore
from carelake.sources.layers import Layer, Release
from carelake.streaming.arrivals import start_foreach_batch, get_checkpoint_folder

COUNTS_TABLE = "tally"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamingCounter:
    """Maintains running counts over a stream.

    ``count`` maps a batch to partial counts, and ``merge`` sums them by key. Each release contains
    the counts table, its ``views``, and its ``feeds`` as JSON. ``with_changes`` maps view names to
    key columns; those views also get a ``<view>_changes`` table of the rows the batch affected.

    ``basis`` identifies the baseline that the views add the counts to. It must stay the same across
    restarts, because a newer baseline would already include some of the counted rows. If
    ``may_start_over`` is set, a new baseline resets the counts and the checkpoint instead.
    """

    layer: Layer
    count: Transform
    merge: Transform
    views: Mapping[str, Transform]
    feeds: Mapping[str, Transform] = field(default_factory=dict)
    with_changes: Mapping[str, Sequence[str]] = field(default_factory=dict)
    basis: str | None = None
    may_start_over: bool = False

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query; see ``start_foreach_batch``."""
        previous = self.layer.latest()
        if self._continues(previous):
            has_checkpoint = AtomicFileStore(
                self.layer.spark, get_checkpoint_folder(self._run_folder)
            ).exists()
            if previous.properties["batch_id"] >= 0 and not has_checkpoint:
                raise ValueError(
                    f"{self.layer.folder} has counts but no checkpoint to resume."
                )
        elif previous is not None and not self.may_start_over:
            raise ValueError(
                f"{self.layer.folder} counts on top of {previous.properties['basis']}. "
                f"To start from {self.basis}, use a new folder and only later events."
            )
        elif previous is not None or interval is not None:
            # Publish an initial release so readers do not have to wait for the first file.
            self.add_batch(empty_df(self.layer.spark, stream_df.schema), -1)
        return start_foreach_batch(
            stream_df, self.add_batch, self._run_folder, interval
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the counts and publish a release, unless it was already committed."""
        draft = self.layer.draft()
        previous = draft.base if self._continues(draft.base) else None
        if previous is not None and batch_id <= previous.properties["batch_id"]:
            if batch_id < previous.properties["batch_id"]:
                raise RuntimeError(
                    f"The checkpoint of {self.layer.folder} is behind its counts."
                )
            # The state store advances only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return

        partial_counts = self.count(batch_df)
        # Stateful streams disable adaptive query execution (AQE) in the batch's session. Starting
        # the plan from the layer's session keeps AQE enabled, including its skew join handling.
        batch_counts = self.merge(
            empty_df(self.layer.spark, partial_counts.schema).unionByName(
                partial_counts
            )
        )
        if previous is None:
            draft.write(COUNTS_TABLE, batch_counts)
        else:
            batch_counts = scratch_table(batch_counts)
            draft.write(
                COUNTS_TABLE,
                self.merge(previous[COUNTS_TABLE].unionByName(batch_counts)),
            )

        tables = {name: view(draft[COUNTS_TABLE]) for name, view in self.views.items()}
        for name, key_columns in self.with_changes.items():
            view_df = tables[name]
            changed_df = (
                view_df
                if previous is None
                else _semi_join_on_key(
                    view_df, self.views[name](batch_counts), key_columns
                )
            )
            tables[f"{name}_changes"] = changed_df
        draft.write_all(tables)
        draft.write_all(
            {name: feed(draft[COUNTS_TABLE]) for name, feed in self.feeds.items()},
            "json",
        )
        draft.publish(batch_id=batch_id, basis=self.basis)

    @property
    def _run_folder(self) -> str:
        """The checkpoint's parent folder, keyed by ``basis`` so that each baseline has its own."""
        return f"{self.layer.folder}/_runs/{sha256(str(self.basis).encode()).hexdigest()[:16]}"

    def _continues(self, release: Release | None) -> bool:
        return release is not None and release.properties["basis"] == self.basis


def _semi_join_on_key(
    left_df: DataFrame, right_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    # Wrap the key columns in a struct to make the join null-safe.
    join_key = struct(*key_columns).alias("_key")
    return keep_matching(
        left_df.select("*", join_key), right_df.select(join_key), "_key"
    ).drop("_key")
