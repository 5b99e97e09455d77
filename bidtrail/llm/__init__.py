"""Operators that turn a text corpus into training data for language models.

They share these conventions:

* Input columns are specified by keyword arguments. All other columns are ignored or passed through.
* An added column overwrites any input column with the same name.
* Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
* Empty input produces an empty result with the usual schema.
* Data read more than once is first materialized to shared storage, so losing an executor costs only its running tasks.
"""
