"""Reference SQL over the stage tables, one file per query, named for what it computes."""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


REFERENCE_QUERIES = ("unloaded_files", "stage_file_inventory")
