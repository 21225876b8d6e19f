"""Named jobs over a folder of input tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it
needs from that folder, composes the operators, and returns a DataFrame.
Jobs that publish tables write them under the session's shared checkpoint
folder (see ``appmotif.session.job_dir``).
"""
