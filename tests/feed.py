"""Builders for small test inputs. All sales, names and API responses are synthetic."""

import datetime
import hashlib
import itertools
import json
from collections.abc import Iterable
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from deedmill.sources.inputs import SCHEMAS

MONTH = "202505"
REGION = "01110"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = itertools.count(1)


def days_after_month_end(day: float = 0) -> datetime.datetime:
    """Return the UTC timestamp ``day`` days after the end of :data:`MONTH`."""
    return datetime.datetime(2025, 6, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        days=day
    )


def make_item(**fields) -> dict:
    """Build a raw sale record with the API's field names and formats."""
    return {
        "dealYear": "2025",
        "dealMonth": "5",
        "dealDay": "7",
        "aptNm": "솔빛",
        "dealAmount": "41,250",
        "excluUseAr": "84.5",
        "floor": "3",
        "sggCd": REGION,
        "umdNm": "들샘동",
        **fields,
    }


def make_trade(day: str | None = "2025-05-07", **columns) -> dict:
    """Build a curated row. The defaults match those of :func:`make_item`."""
    date = day and datetime.date.fromisoformat(day)
    return {
        "apt_name": "솔빛",
        "deal_amount": 41_250,
        "exclusive_area": 84.5,
        "floor_no": 3,
        "sgg_code": REGION,
        "umd_name": "들샘동",
        "deal_date": date,
        "year": date and date.year,
        "month": date and date.month,
        **columns,
    }


def make_page(
    items: Iterable[dict], total: int | str | None = None, size: int | str = 10
) -> str:
    """Build one page of an XML API response."""
    elements = [
        "".join(
            f"<{name}>{escape(text)}</{name}>" for name, text in fields.items() if text
        )
        for fields in items
    ]
    return (
        '<?xml version="1.0" encoding="UTF-8"?><response><header><resultCode>000</resultCode>'
        f"</header><body><items>{''.join(f'<item>{element}</item>' for element in elements)}"
        f"</items><numOfRows>{size}</numOfRows>"
        f"<totalCount>{len(elements) if total is None else total}</totalCount></body></response>"
    )


def document(items: list[dict] | dict | None, total: int | str | None = None) -> str:
    """Build a raw-zone JSON document."""
    count = len(items) if isinstance(items, list) else int(items is not None)
    body = {
        "items": {"item": items},
        "totalCount": str(count if total is None else total),
    }
    return json.dumps({"response": {"body": body}}, indent=4, ensure_ascii=False)


def make_request(body: str | None, **columns) -> dict:
    """Build a request log row."""
    key = {"deal_ymd": MONTH, "lawd_cd": REGION, "fetch_id": 1, "page_no": 1}
    response = {
        "attempt": 1,
        "fetched_at": days_after_month_end(),
        "status_code": 200,
        "body": body,
    }
    return {"request_id": next(_id_counter), "run_id": 1, **key, **response, **columns}


def make_upload(body: str, **columns) -> dict:
    """Build a raw-zone upload row."""
    key = {"deal_ymd": MONTH, "lawd_cd": REGION}
    return {
        "upload_id": next(_id_counter),
        **key,
        "landed_at": days_after_month_end(),
        "body": body,
        **columns,
    }


def listing(
    day: float = 0, deal_ymd: str = MONTH, lawd_cd: str = REGION, **fields
) -> dict:
    """Build a flattened :func:`make_item` row for the snapshot fetched on the given day."""
    snapshot = {
        "deal_ymd": deal_ymd,
        "lawd_cd": lawd_cd,
        "fetched_at": days_after_month_end(day),
    }
    item_columns = {name.lower(): value for name, value in make_item(**fields).items()}
    return {"item_id": next(_id_counter), **snapshot, **item_columns}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def hash_data_files(uri: str) -> dict[str, str]:
    """Return the SHA-256 of each non-hidden file under a local directory, by relative path."""
    root = Path(uri.removeprefix("file:"))
    relative_paths = [
        path.relative_to(root) for path in root.rglob("*") if path.is_file()
    ]
    return {
        str(path): hashlib.sha256((root / path).read_bytes()).hexdigest()
        for path in relative_paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }
