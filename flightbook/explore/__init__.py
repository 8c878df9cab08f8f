"""Ad-hoc mart access: validated SQL, star joins, column profiles and natural-language queries."""
