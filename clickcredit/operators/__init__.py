"""DataFrame operators of the attribution job (each is ``DataFrame -> DataFrame``)."""
