"""Named jobs.  Every public job is a function of ``(spark, data_dir)``
that reads the programme tables under ``data_dir`` and returns a DataFrame;
the ``*_frame`` helpers beside them take DataFrames and do the work."""
