"""The analytics: DataFrame-to-DataFrame functions over lines and edits."""
