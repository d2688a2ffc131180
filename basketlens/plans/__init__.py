"""Named jobs over a dataset folder.

Every public function here takes ``(spark, root)``, where ``root`` is the
folder holding the raw inputs, and returns a DataFrame. Build jobs also write
tables under the session's shared work folder (see ``workspace``).
"""
