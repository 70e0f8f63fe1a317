"""Small-file compaction for a warehouse that receives many small loads."""

from __future__ import annotations

from tillhouse.jobs.marts import MARTS_MARK
from tillhouse.jobs.snowflake import SNOWFLAKE_WATERMARK
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import STAGING

SMALL_FOLDER_BYTES = 1 << 30


def compact(warehouse: Warehouse, small_bytes: int = SMALL_FOLDER_BYTES) -> None:
    """Compact each table's small folders so that readers list and open fewer files. The data is unchanged.

    Staged lines not yet loaded into the marts or the snowflake schema are kept separate from processed ones.
    """
    with warehouse.load() as load:
        min_watermark = min(
            load.marks.get(watermark_key, load.version)
            for watermark_key in (MARTS_MARK, SNOWFLAKE_WATERMARK)
        )
        for table in load.tables():
            load.merge_small_folders(
                table,
                small_bytes,
                min_watermark if table.name == STAGING.name else load.version,
            )
