"""Pure, row-level column expressions evaluated in the JVM."""
