"""Apply address change logs and sales restatements to stored tables."""
