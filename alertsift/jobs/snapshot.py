"""Exports a warehouse snapshot for the plans, which read tables from plain directories."""

import logging
from functools import partial

from alertsift.session import run_concurrently
from alertsift.sources.bucketing import write_bucketed
from alertsift.sources.catalog import ID_KEYED_TABLES, table_path
from alertsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SMALL_TABLES = ("technique_lookup", "saved_models")


def write_snapshot(warehouse: Warehouse, data_dir: str, buckets: int) -> None:
    """Write alerts, labels and scores with the same bucketing by id, so that they are shuffled only once.

    Choose ``buckets`` so that each event table bucket is about 1 GB, with at least as many buckets as cluster cores.
    """

    def write_table(name: str) -> None:
        df = warehouse.read(name)
        path = table_path(data_dir, name)
        if name in ID_KEYED_TABLES:
            write_bucketed(df, path, buckets)
        else:
            df.write.parquet(path)

    run_concurrently(
        warehouse.spark,
        *(partial(write_table, name) for name in (*ID_KEYED_TABLES, *SMALL_TABLES))
    )
    log.info("snapshot with %d buckets written to %s", buckets, data_dir)
