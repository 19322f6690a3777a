"""Column expressions for text, money, dates and report labels. All run in the JVM, without Python UDFs."""
