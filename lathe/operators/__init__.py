"""DataFrame -> DataFrame operators; each composes with ``df.transform``."""
