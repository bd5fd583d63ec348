"""The warehouse's jobs and reports, by topic.

In each topic, ``queries`` has ready-made functions of a session and a folder of Parquet exports. The ``sql`` folder
beside it states their results in plain SQL, which the tests compare them with.
"""
