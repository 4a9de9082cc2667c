"""The analytical layer: a star schema with two fact tables and conformed dimensions."""
