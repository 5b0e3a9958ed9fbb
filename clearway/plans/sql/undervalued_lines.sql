SELECT * FROM detail WHERE undervalued
