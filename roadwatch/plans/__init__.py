"""Named jobs over a folder of tables: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the tables as ``<name>.parquet``.  Jobs whose
purpose is to write (cleaned logs, snapshots, exports, merged stores) write
below the session's shared folder and return what they wrote, read back.
"""
