"""Rule-driven schema migration of large repository exports on Spark.

Operators rename, copy and delete typed items and their key/value properties,
and retype and edit objects inside tables of plain or compressed JSON
documents, keeping index, backup and archive tables in step. Every operator is
a DataFrame transformation that leaves its input untouched.
"""
