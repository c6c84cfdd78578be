"""Text corpus preprocessing for LLM training. No other subpackage depends on this one."""
