"""Graph analyses of authors, email addresses, commits and repositories."""
