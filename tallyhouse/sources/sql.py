"""DuckDB SQL fragments for reading the lake, shared by each domain's ``sql`` module.

Those modules provide a single-node SQL reference implementation of each query, with the lake tables
as views and the time zone set to UTC. No job runs them; they document the expected results and let
the tests check the Spark plans against a simpler, independent implementation.
"""

from tallyhouse.sources.schemas import SHEETS


def sheet(name: str) -> str:
    select_list = ", ".join(
        f"nullif({column}, '') AS {column}"
        for column in (*SHEETS[name], "business_type")
    )
    return f"(SELECT {select_list} FROM mapping_sheets WHERE sheet = '{name}')"


def json_documents_sql(table: str, condition: str) -> str:
    """Build a subquery for the rows whose body is a JSON object, exposing the parsed object as ``doc``."""
    return f"""(SELECT * FROM (SELECT *, try_cast(body AS JSON) AS doc FROM {table} WHERE {condition})
        WHERE json_type(doc) = 'OBJECT')"""


def pages(api: str) -> str:
    return json_documents_sql("api_pages", f"api = '{api}' AND status_code = 200")


def try_cast_sql(expr: str, data_type: str) -> str:
    if data_type == "TIMESTAMP":
        return f"try_cast({expr} AS TIMESTAMPTZ)::TIMESTAMP"
    return (
        expr
        if data_type == "VARCHAR"
        else f"try_cast(nullif({expr}, 'nan') AS {data_type})"
    )


def json_field_sql(document: str, path: str, data_type: str = "VARCHAR") -> str:
    return try_cast_sql(f"json_extract_string({document}, '$.{path}')", data_type)


def csv_table_sql(
    path_pattern: str, separator: str = ",", /, **columns: tuple[str, str]
) -> str:
    """Build a subquery that parses matching uncompressed CSV files. Each column is a ``(header, type)`` pair."""
    select_list = ", ".join(
        try_cast_sql(
            f"nullif(fields[list_position(header, '{header}')], '')", data_type
        )
        + f" AS {name}"
        for name, (header, data_type) in columns.items()
    )
    return rf"""(SELECT file_path, len(fields) > len(header) AS overlong, {select_list} FROM (
        SELECT file_path, lines[1] AS header, unnest(lines[2:]) AS fields FROM (
            SELECT file_path, [
                [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
                 FOR cell IN regexp_extract_all(
                    line || '{separator}', '("(?:[^"]|"")*"|[^{separator}]*){separator}', 1)]
                FOR line IN regexp_extract_all(decode(content), '(?:[^"\r\n]|"[^"]*")+')] AS lines
            FROM landing_files WHERE regexp_full_match(file_path, '{path_pattern}'))))"""
