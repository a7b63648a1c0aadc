"""Jobs: each registered job takes ``(spark, tables_dir)``, reads the raw tables it needs from
that folder and returns its result as a DataFrame. Jobs that the data team schedules also write
their tables under the session's shared checkpoint folder."""
