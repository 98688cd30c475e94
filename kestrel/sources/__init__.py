"""Readers and writers: text trees, whole files, containers, catalogs, formats, JDBC."""
