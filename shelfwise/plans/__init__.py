"""Jobs over the stored tables.

Each public function here takes a ``SparkSession`` and the folder holding
the tables (``game_listings``, ``game_requirements``, ``report_lines``) and
returns the job's result as a DataFrame.  Jobs that must leave files
behind (cleaned table, feature table, exports, streams) write them under
the session's checkpoint folder or a folder the caller names.
"""
