"""Surrogate keys: the MD5 of a business key, so every table can derive them without a lookup."""


def entity_key(entity: str) -> str:
    """Return a select expression hashing `<entity>_id` to `<entity>_key`, null for a null id."""
    return f"md5({entity}_id) AS {entity}_key"


def composite_key(*columns: str) -> str:
    """Hash the columns concatenated with '|'. The result is null if any column is null."""
    concat_args = ", '|', ".join(f"CAST({column} AS STRING)" for column in columns)
    return f"md5(concat({concat_args}))"
