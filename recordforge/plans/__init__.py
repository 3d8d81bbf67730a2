"""Domain jobs: reports, validation and change jobs per record domain.

``*_reports`` modules hold DataFrame-in, DataFrame-out report operators;
``shop``, ``hospital`` and the other domain modules hold the runnable jobs,
each a function of ``(spark, tables_folder)``.
"""
