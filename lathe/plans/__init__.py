"""Complete jobs bound to a folder of Parquet tables.

Each job takes the session and the tables folder, reads the tables it needs, writes the
outputs the job is defined to leave behind (into ``output`` or a fresh folder under the
session's shared work folder) and returns its result rows as a lazy DataFrame.
"""
