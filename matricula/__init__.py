"""matricula: Spark-native loader that turns dirty university registry sheets into
clean, deduplicated, referentially sound relational tables.

Sub-packages:
    functions  column expressions for cleaning cells (text, keys, dates, integers, headers)
    operators  generic DataFrame operators (deduplication, checks, upsert, relations)
    sources    readers for staged sheets and spreadsheet workbooks
    sinks      writers for table versions, reject tables and JDBC delivery
    plans      the academic-records loads and the reports built on them
    streaming  continuous and resumable loads of enrolment workbooks
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
