"""DataFrame -> DataFrame operators of the pipelines; no writes happen here."""
