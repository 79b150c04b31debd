"""Command-line interface: ``python -m tillstar.llm <query> <data_dir> <output>``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser

from tillstar.llm import queries
from tillstar.session import build_session
from tillstar.storage import remove_working_folders, write_table


def main() -> None:
    """Run a corpus query and write the full result to a subfolder named after the query."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = ArgumentParser(prog="tillstar.llm", description=main.__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    options = parser.parse_args()
    query = queries_by_name[options.query]
    kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    with build_session() as spark:
        try:
            write_table(
                query(spark, options.data_dir, **kwargs), options.output, options.query
            )
        finally:
            remove_working_folders(spark)


if __name__ == "__main__":
    main()
