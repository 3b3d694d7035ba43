"""Extract the main text of web pages. `main_text` is the entry point; other modules support it."""
