"""clinlake: a Spark-native lakehouse for clinical search-API records.

Pages of Patient, Encounter, Observation and Condition search results are
archived (raw), exploded into one hashed row per entry (bronze), mapped and
cleaned into typed tables (silver), versioned as type 2 history, and
summarised per patient (gold).  Every transform is a function of DataFrames
so that Catalyst plans the whole job; I/O lives in ``sources`` and ``sinks``.
"""

__version__ = "0.1.0"
