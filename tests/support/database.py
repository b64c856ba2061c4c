"""JDBC options for extraction tests. Derby runs in Spark's JVM, so it needs no server or port."""

DERBY_OPTIONS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
