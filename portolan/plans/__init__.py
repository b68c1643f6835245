"""Jobs that wire operators into warehouse builds, checks and analyses.

Every ``*_job`` function takes ``(spark, folder)``, where ``folder`` holds the
landing tables described in ``portolan.sources.landing``.
"""
