"""Operators: DataFrame -> DataFrame functions over keyed rows."""
