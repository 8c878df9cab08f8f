"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame and the name of its text column. Unless documented otherwise:

- It returns one row per input row, with result columns added. Duplicate rows are preserved, and
  empty input produces an empty DataFrame with the usual output schema.
- Other columns pass through unchanged, including nulls. A result column replaces any input column
  of the same name.
- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Texts are never truncated. Offsets are in code points, and end offsets are exclusive.

Nothing else in the library depends on this package.
"""
