"""Named jobs.  Each public job is a function of (spark, data_dir) that reads
the tables it needs from ``data_dir`` and returns a DataFrame; jobs that
publish tables write them under a fresh run folder in the shared
checkpoint folder (see :mod:`cabmeter.session`)."""
