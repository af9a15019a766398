"""Column expressions for collector settings: book lists and request URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spreadlake.functions.columns import ColumnOrName


def split_book_names(requested_books: ColumnOrName) -> Column:
    """Split comma-separated book names without trimming them or dropping empty or duplicate entries."""
    return F.split(requested_books, ",")


def request_url(
    base_url: ColumnOrName, request_path: ColumnOrName, book: ColumnOrName
) -> Column:
    """Concatenate the URL parts with no separator or escaping; return null if any part is null."""
    return F.concat(base_url, request_path, book)
