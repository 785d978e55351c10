"""Java UDFs for JVM functionality that has no built-in Spark SQL function.

The Java sources in this package are compiled on first use by Janino, Spark's codegen compiler,
so no build step or JDK is needed. Janino does not support generics.
"""

import io
import threading
import weakref
import zipfile
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from driftlens import storage

_classes_by_context = weakref.WeakKeyDictionary()
_ship_lock = threading.Lock()


def call_java_udf(name: str, argument: Column | str) -> Column:
    """Apply the UDF returned by ``function()`` of the class in ``<name>.java`` to a column."""
    spark = SparkSession.active()
    with _ship_lock:
        classes = _classes_by_context.setdefault(spark.sparkContext, {})
        if name not in classes:
            classes[name] = _compile_and_ship(spark, name)
    java_udf = classes[name].newInstance().function().withName(name)
    column = col(argument) if isinstance(argument, str) else argument
    return Column(java_udf.apply(spark._jvm.PythonUtils.toSeq([column._jc])))


def _compile_and_ship(spark: SparkSession, name: str) -> JavaObject:
    """Compile one source file, ship it to the executors as a JAR and return its main class."""
    compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.cook(resources.files(__name__).joinpath(f"{name}.java").read_text("utf-8"))
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as archive:
        for class_name, bytecode in compiler.getBytecodes().items():
            archive.writestr(class_name.replace(".", "/") + ".class", bytes(bytecode))
    jar_path = storage.new_run_folder(spark, name) + ".jar"
    storage.write_bytes(spark, jar_path, jar_buffer.getvalue())
    spark.sparkContext._jsc.addJar(jar_path)
    return compiler.getClassLoader().loadClass(f"driftlens.{name}")
