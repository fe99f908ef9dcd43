"""The jobs of a bookkeeping lakehouse, built from the library.

Every job is a function of a session and ``data_dir``, the folder of landed raw tables, and returns its
result. Jobs that keep tables also take ``out``, the folder for those tables and their checkpoints: with
the same ``out`` a second call resumes, and without one the job starts afresh in shared scratch space.
"""
