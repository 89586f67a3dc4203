"""The analytics jobs, written as lazy DataFrame plans."""
