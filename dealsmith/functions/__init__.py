"""Column expressions, all JVM-side apart from the legacy record decoder's fallback."""
